"""Models trained on the fact table: position bias, expected CTR, click forecasts and query segments."""

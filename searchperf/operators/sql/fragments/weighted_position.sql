sum(avg_position * impressions) FILTER (avg_position >= 1) / nullif(sum(impressions) FILTER (avg_position >= 1), 0)

"""Jobs that write to a warehouse. Each commits its tables atomically and can be rerun after an interruption."""

"""Run planning: select the dates due for loading and the pages that fit within the API call quota."""

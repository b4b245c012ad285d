SELECT * REPLACE ($normalized_url AS url) FROM search_raw WHERE query IS NOT NULL AND url IS NOT NULL

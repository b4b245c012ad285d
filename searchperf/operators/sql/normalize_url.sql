SELECT row_no, $normalized_url AS normalized_url, $broken_host AS bad_url FROM search_raw

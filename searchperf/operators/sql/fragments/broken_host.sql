coalesce(regexp_matches(
    $normalized_url, '^([a-z][a-z0-9+.-]*:)?//([^/\]]*\[[^/\]]*|[^/\[]*\][^/\[]*)(/|\z)'), false)

(json_type(answer) IS DISTINCT FROM 'OBJECT'
 OR json_type(answer, 'rows') NOT IN ('NULL', 'ARRAY')
 OR len(list_filter(json_extract(answer, '$$.rows[*]'), lambda r:
        json_type(r) NOT IN ('NULL', 'OBJECT')
        OR json_type(r, 'keys') NOT IN ('NULL', 'ARRAY')
        OR json_type(r, 'clicks') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR json_type(r, 'impressions') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR json_type(r, 'position') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0) IS TRUE

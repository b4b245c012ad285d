WITH RECURSIVE $chain
SELECT h.site_id, h.data_date, count(c.page_id) AS chain_pages, coalesce(sum(c.record_count), 0)::BIGINT AS records,
       coalesce(bool_or(c.record_count < c.row_limit), false) AS is_complete,
       if(is_complete, NULL, records) AS missing_row, count(*) - chain_pages AS unused_pages
FROM headers h LEFT JOIN chain c ON c.page_id = h.page_id
GROUP BY h.site_id, h.data_date

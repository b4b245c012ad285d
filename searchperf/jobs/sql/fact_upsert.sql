WITH RECURSIVE $chain
SELECT *, 'kept' AS action FROM search_fact
SEMI JOIN chain_facts d USING (site_id, data_date) ANTI JOIN chain_facts u USING (site_id, data_date, url, query)
UNION ALL
SELECT *, 'updated' FROM chain_facts SEMI JOIN search_fact USING (site_id, data_date, url, query)
UNION ALL
SELECT *, 'inserted' FROM chain_facts ANTI JOIN search_fact USING (site_id, data_date, url, query)

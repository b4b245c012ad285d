sum(coalesce(impressions, 0))::BIGINT AS impressions,
sum(coalesce(clicks, 0))::BIGINT AS clicks,
avg(coalesce(position, 0)) AS avg_position

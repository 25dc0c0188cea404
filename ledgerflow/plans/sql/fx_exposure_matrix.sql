SELECT currency,
       sum(amount) FILTER (WHERE country = 'UK') AS vol_uk,
       sum(amount) FILTER (WHERE country = 'US') AS vol_us,
       sum(amount) FILTER (WHERE country = 'Germany') AS vol_germany,
       sum(amount) FILTER (WHERE country = 'Kenya') AS vol_kenya,
       sum(amount) FILTER (WHERE country = 'Nigeria') AS vol_nigeria,
       sum(amount) FILTER (WHERE country = 'South Africa') AS vol_south_africa,
       sum(amount) FILTER (WHERE country IS NULL OR country NOT IN
           ('UK', 'US', 'Germany', 'Kenya', 'Nigeria', 'South Africa')) AS vol_other,
       sum(amount) AS vol_total
FROM silver GROUP BY currency

SELECT city, count(site_id) AS sites, list_sort(list(site_id)) AS site_ids
FROM sites GROUP BY city HAVING count(site_id) > 1

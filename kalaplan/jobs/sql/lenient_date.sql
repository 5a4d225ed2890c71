-- Distinct delivery-date texts read leniently as dates.
WITH r AS (SELECT DISTINCT delivery_date FROM delivery_cells WHERE delivery_date IS NOT NULL)
SELECT delivery_date AS raw, CASE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND abs(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE) < 3000000 THEN (DATE '1899-12-30' + trunc(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE)::INTEGER)::DATE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '\d{4}[-/]\d{1,2}[-/]\d{1,2}') AND year(try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')) >= 1700 THEN try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')::DATE END AS value FROM r

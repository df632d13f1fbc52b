SELECT row_no, customer, farm, pond, "date",
       CASE WHEN ts IS NULL THEN 'undated' ELSE 'blank_key' END AS reason
FROM log_vis
WHERE ts IS NULL OR trim(customer, __WS__) = '' OR trim(farm, __WS__) = '' OR trim(pond, __WS__) = ''

SELECT p.row_no,
       coalesce(nullif(p."timestamp", 'nan'), '') AS "timestamp",
       coalesce(nullif(p."customer", 'nan'), '') AS "customer",
       coalesce(nullif(p."farm", 'nan'), '') AS "farm",
       coalesce(nullif(p."zone", 'nan'), '') AS "zone",
       coalesce(nullif(p."area", 'nan'), '') AS "area",
       coalesce(nullif(p."pond", 'nan'), '') AS "pond",
       coalesce(nullif(p."date", 'nan'), '') AS "date",
       coalesce(nullif(p."species_culture", 'nan'), '') AS "species_culture",
       coalesce(nullif(p."cycle_type", 'nan'), '') AS "cycle_type",
       coalesce(nullif(p."doc", 'nan'), '') AS "doc",
       coalesce(nullif(p."density", 'nan'), '') AS "density",
       coalesce(nullif(p."feed_per_day", 'nan'), '') AS "feed_per_day",
       coalesce(nullif(p."abw", 'nan'), '') AS "abw",
       coalesce(nullif(p."expect_harvest_kg", 'nan'), '') AS "expect_harvest_kg",
       coalesce(nullif(p."survival_qty", 'nan'), '') AS "survival_qty",
       coalesce(nullif(p."issues", 'nan'), '') AS "issues",
       coalesce(nullif(p."water_color", 'nan'), '') AS "water_color",
       coalesce(nullif(p."grade", 'nan'), '') AS "grade",
       coalesce(nullif(p."remark", 'nan'), '') AS "remark",
       coalesce(nullif(p."technician", 'nan'), '') AS "technician",
       coalesce(nullif(p."harvest_date", 'nan'), '') AS "harvest_date",
       coalesce(nullif(p."harvest_type", 'nan'), '') AS "harvest_type",
       coalesce(nullif(p."harvest_kg", 'nan'), '') AS "harvest_kg",
       coalesce(nullif(p."harvest_abw", 'nan'), '') AS "harvest_abw",
       coalesce(nullif(p."harvest_date_2", 'nan'), '') AS "harvest_date_2",
       coalesce(nullif(p."harvest_type_2", 'nan'), '') AS "harvest_type_2",
       coalesce(nullif(p."harvest_kg_2", 'nan'), '') AS "harvest_kg_2",
       '' AS harvest_abw_2, v.deleted, v.harvest_status, v.ts
FROM pond_log p JOIN log_vis v ON v.row_no = p.row_no

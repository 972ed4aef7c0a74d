with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (select work_station_id, job_order_operation_id,
  case when regexp_matches(lower(coalesce(trim(prod_order_reference_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(prod_order_reference_no) end as prod_order from cur)
select work_station_id, prod_order, job_order_operation_id, count(*) as n_readings from k
where prod_order is not null and job_order_operation_id is not null group by 1, 2, 3

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (select unique_code,
  case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(produced_stock_no) end as stock_no,
  case when regexp_matches(lower(coalesce(trim(operationtaskcode), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(operationtaskcode) end as op_tc,
  case when regexp_matches(lower(coalesce(trim(job_order_reference_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(job_order_reference_no) end as job_order,
  case when regexp_matches(lower(coalesce(trim(prod_order_reference_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(prod_order_reference_no) end as prod_order
  from cur)
select *, cast((stock_no is null)::int + (op_tc is null)::int + (job_order is null)::int + (prod_order is null)::int as integer) as n_missing from k

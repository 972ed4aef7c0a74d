with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (select distinct work_station_id,
  case when regexp_matches(lower(coalesce(trim(operationtaskcode), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(operationtaskcode) end as op_tc,
  case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(produced_stock_no) end as stock_no,
  job_order_operation_id as pid from cur)
select *, 'ws' || work_station_id || '__' || coalesce(regexp_replace(op_tc, '[^A-Za-z0-9_.\-]+', '_', 'g'), 'NA') || '__'
       || coalesce(regexp_replace(stock_no, '[^A-Za-z0-9_.\-]+', '_', 'g'), 'NA') || '__' || coalesce(cast(pid as varchar), 'NA') as model_key
from k

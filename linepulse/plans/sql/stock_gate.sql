with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (select work_station_id, measurement_date,
  case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(produced_stock_no) end as stock_no
  from cur where upper(trim(workstation_state)) = 'PRODUCTION')
select work_station_id, stock_no, count(distinct measurement_date) as n_times, count(distinct measurement_date) >= 2 as passes
from k where stock_no is not null group by 1, 2

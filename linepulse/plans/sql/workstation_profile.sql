with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), r as (select work_station_id,
  case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then 'NONE' else trim(produced_stock_no) end as stock_no,
  trim(equipment_name) as sensor, floor(epoch_us(measurement_date) / 60000000) as b
  from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading)),
s as (select work_station_id, stock_no, max(b) - min(b) + 1 as nb, count(*) as stock_rows, count(distinct sensor) as stock_sensors from r group by 1, 2)
select r.work_station_id, r.stock_no, r.sensor, count(*) as n_rows, count(distinct b) / any_value(nb) as coverage,
       any_value(stock_rows) as stock_rows, any_value(stock_sensors) as stock_sensors
from r join s using (work_station_id, stock_no) group by 1, 2, 3

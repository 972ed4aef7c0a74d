with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), outs as (select work_station_id, trim(equipment_name) as sensor, measurement_date, unique_code, counter_reading as value from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading)), r as (
  select *, row_number() over w as rn, first_value(value) over w as last_v, count(*) over (partition by work_station_id, sensor) as n
  from outs window w as (partition by work_station_id, sensor order by measurement_date desc, unique_code desc))
select work_station_id, sensor, any_value(last_v) as last_value,
       coalesce(min(rn) filter (where value <> last_v) - 1, any_value(n)) as run_length, any_value(n) as n
from r group by 1, 2

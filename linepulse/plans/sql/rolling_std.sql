with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), outs as (select work_station_id, trim(equipment_name) as sensor, measurement_date, unique_code, counter_reading as value from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading))
select unique_code, work_station_id, sensor, cast(count(*) over w as integer) as n,
       case when count(*) over w <= 10 then 0.1 else stddev_pop(value) over w end as std
from outs window w as (partition by work_station_id, sensor order by measurement_date, unique_code rows between 4999 preceding and current row)

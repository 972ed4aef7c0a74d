with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), v as (select work_station_id, trim(equipment_name) as sensor,
  case when equipment_type then gen_read_val when not equipment_type then counter_reading end as value from cur)
select work_station_id, sensor, count(*) as n, avg(value) as mean_value, stddev_pop(value) as std_pop, min(value) as min_value,
       max(value) as max_value
from v where value is not null and not isnan(value) and not isinf(value) group by 1, 2

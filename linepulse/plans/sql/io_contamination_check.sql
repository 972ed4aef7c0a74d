with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select work_station_id, trim(equipment_name) as sensor, count(*) filter (where equipment_type) as n_in,
       count(*) filter (where not equipment_type) as n_out
from cur where trim(equipment_name) is not null group by 1, 2 having n_in > 0 and n_out > 0

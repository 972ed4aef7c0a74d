with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select cast(row_number() over (order by measurement_date desc, unique_code) as integer) as rank, unique_code,
       measurement_date, work_station_id, equipment_name, counter_reading, gen_read_val
from cur order by measurement_date desc, unique_code limit 1000

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select unique_code, case when equipment_type then 'input' else 'output' end as side, work_station_id, measurement_date,
       trim(equipment_name) as sensor, case when equipment_type then gen_read_val else counter_reading end as value
from cur where equipment_type is not null

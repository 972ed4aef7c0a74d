with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select unique_code, measurement_date, inserted_at, work_station_id, equipment_name, equipment_type, counter_reading,
       gen_read_val, good, workstation_state, produced_stock_no, job_order_operation_id
from cur

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select * from (
  select job_order_operation_id, cast(row_number() over (partition by job_order_operation_id
         order by measurement_date desc, unique_code) as integer) as pos, unique_code, measurement_date, equipment_name,
         equipment_type, counter_reading, gen_read_val
  from cur where job_order_operation_id is not null) where pos <= 20000

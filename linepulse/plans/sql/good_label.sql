with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), pts as (
  select job_order_operation_id, measurement_date,
         arg_max_null(upper(trim(workstation_state)), (inserted_at, unique_code)) as state,
         arg_max_null(good, (inserted_at, unique_code)) as good
  from cur where job_order_operation_id is not null group by 1, 2)
select job_order_operation_id, measurement_date,
       cast(case when state = 'PRODUCTION' and good then 1 when state = 'PRODUCTION' and not good then 0 end as integer) as label
from pts where state = 'PRODUCTION' and good is not null

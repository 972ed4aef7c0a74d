with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), pts as (
  select work_station_id, measurement_date,
         arg_max_null(upper(trim(workstation_state)), (inserted_at, unique_code)) as state,
         arg_max_null(good, (inserted_at, unique_code)) as good
  from cur group by 1, 2)
select work_station_id, state, good, count(*) as n from pts group by 1, 2, 3

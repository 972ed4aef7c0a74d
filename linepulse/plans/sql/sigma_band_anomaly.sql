with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), outs as (select work_station_id, trim(equipment_name) as sensor, measurement_date, unique_code, counter_reading as value from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading)), m as (
  select *, count(*) over w as n, avg(value) over w as mean, stddev_pop(value) over w as sd
  from outs window w as (partition by work_station_id, sensor order by measurement_date, unique_code rows between 5000 preceding and 1 preceding)),
s as (select *, case when n <= 10 then 0.1 else greatest(sd, 0.1) end as sigma from m where n > 0),
b as (select *, case when mean + 3 * sigma < 0.1 then mean - 0.1 else mean - 3 * sigma end as lower,
             case when mean + 3 * sigma < 0.1 then mean + 0.1 else mean + 3 * sigma end as upper from s)
select unique_code, work_station_id, sensor, measurement_date, value, mean, sigma, lower, upper,
       cast(case when value < lower or value > upper then 1 else 0 end as integer) as anomaly from b

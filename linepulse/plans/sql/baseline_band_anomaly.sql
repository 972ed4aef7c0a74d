with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), outs as (select work_station_id, trim(equipment_name) as sensor, measurement_date, unique_code, counter_reading as value from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading)), p as (
  select *, list_sort(list(value) over (partition by work_station_id, sensor order by measurement_date, unique_code
                                        rows between 50 preceding and 1 preceding)) as prev
  from outs),
q as (select *, len(prev) as n, cast(floor(0.2 * len(prev)) as integer) as k from p where len(prev) > 0),
bl as (select *, case when list_min(prev) = list_max(prev) then list_min(prev) else list_avg(list_slice(prev, k + 1, n - k)) end as baseline from q),
bd as (select *, baseline - case when baseline = 0 then 1.0 else 0.05 * abs(baseline) end as lower,
              baseline + case when baseline = 0 then 1.0 else 0.05 * abs(baseline) end as upper from bl)
select unique_code, work_station_id, sensor, measurement_date, value, baseline, lower, upper,
       cast(case when value < lower or value > upper then 1 else 0 end as integer) as anomaly from bd

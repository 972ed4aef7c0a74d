with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), v as (select work_station_id, measurement_date, trim(equipment_name) as sensor,
  case when equipment_type then gen_read_val when not equipment_type then counter_reading end as value from cur),
t as (select work_station_id, count(distinct measurement_date) as tt from v group by 1),
p as (select work_station_id, sensor, count(distinct measurement_date) filter (where value is not null and not isnan(value) and not isinf(value)) as pp from v group by 1, 2)
select p.work_station_id, p.sensor, 1.0 - pp / tt as missing_ratio, 1.0 - pp / tt > 0.5 as dropped from p join t using (work_station_id)

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), outs as (select work_station_id, trim(equipment_name) as sensor, measurement_date, unique_code, counter_reading as value from cur where equipment_type = false and counter_reading is not null and not isnan(counter_reading) and not isinf(counter_reading)), obs as (select work_station_id, sensor, cast(floor(epoch_us(measurement_date) / 21600000000) as bigint) as b, arg_max_null(value, (measurement_date, unique_code)) as y, count(*) as n_obs from outs group by 1, 2, 3),
span as (select work_station_id, sensor, min(b) as lo, max(b) as hi from obs group by 1, 2),
grid as (select s.work_station_id, s.sensor, g.b, make_timestamp(g.b * 21600000000) as bucket, o.y, coalesce(o.n_obs, 0) as n_obs
         from span s, lateral (select unnest(range(s.lo, s.hi + 1)) as b) g
         left join obs o on o.work_station_id = s.work_station_id and o.sensor is not distinct from s.sensor and o.b = g.b),
filled as (select *, case when y is null and g_last is not null and b - g_last <= 4 then true else false end as filled,
                  case when y is null and g_last is not null and b - g_last <= 4 then v_last else y end as yf
           from (select *, max(case when y is not null then b end) over w as g_last, last_value(y ignore nulls) over w as v_last
                 from grid window w as (partition by work_station_id, sensor order by b rows between unbounded preceding and current row)))
select work_station_id, sensor, bucket, yf as y, filled from filled

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), v as (
  select work_station_id,
         case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(produced_stock_no) end as stock_no,
         measurement_date, coalesce(trim(equipment_name), chr(1)) as sensor, inserted_at, unique_code,
         case when equipment_type then gen_read_val when not equipment_type then counter_reading end as v0
  from cur where upper(trim(workstation_state)) = 'PRODUCTION'),
cells as (select work_station_id, stock_no, measurement_date, sensor,
                 arg_max_null(case when isnan(v0) or isinf(v0) then null else v0 end, (inserted_at, unique_code)) as value
          from v where stock_no is not null group by 1, 2, 3, 4),
grp as (select work_station_id, stock_no from cells group by 1, 2 having count(distinct measurement_date) >= 2),
pres as (select c.* from cells c join grp using (work_station_id, stock_no) where value is not null),
sens as (select work_station_id, stock_no, sensor, count(*) as n_self from pres group by 1, 2, 3),
pairs as (select a.work_station_id, a.stock_no, a.sensor as sensor_a, b.sensor as sensor_b, a.value as va, b.value as vb
          from pres a join pres b on a.work_station_id = b.work_station_id and a.stock_no = b.stock_no
           and a.measurement_date = b.measurement_date and a.sensor < b.sensor),
ranked as (select *,
  rank() over (partition by work_station_id, stock_no, sensor_a, sensor_b order by va)
    + (count(*) over (partition by work_station_id, stock_no, sensor_a, sensor_b, va) - 1) / 2.0 as ra,
  rank() over (partition by work_station_id, stock_no, sensor_a, sensor_b order by vb)
    + (count(*) over (partition by work_station_id, stock_no, sensor_a, sensor_b, vb) - 1) / 2.0 as rb
  from pairs),
st as (select work_station_id, stock_no, sensor_a, sensor_b, count(*) as n, corr(ra, rb) as r, min(va) as mina, max(va) as maxa,
              min(vb) as minb, max(vb) as maxb from ranked group by 1, 2, 3, 4),
up as (select work_station_id, stock_no, sensor_a, sensor_b, n,
              case when n >= 3 and mina < maxa and minb < maxb then greatest(-1.0, least(1.0, coalesce(r, 0.0))) else 0.0 end as rho from st),
mir as (select * from up union all select work_station_id, stock_no, sensor_b, sensor_a, n, rho from up),
mat as (select a.work_station_id, a.stock_no, a.sensor as sensor_a, b.sensor as sensor_b,
       case when a.sensor = b.sensor then 1.0 else coalesce(m.rho, 0.0) end as rho,
       case when a.sensor = b.sensor then a.n_self else coalesce(m.n, 0) end as n_pairs
from sens a join sens b on a.work_station_id = b.work_station_id and a.stock_no = b.stock_no
left join mir m on m.work_station_id = a.work_station_id and m.stock_no = a.stock_no and m.sensor_a = a.sensor and m.sensor_b = b.sensor)
select stock_no, nullif(sensor_a, chr(1)) as sensor_a, nullif(sensor_b, chr(1)) as sensor_b,
       greatest(-0.999999, least(0.999999, tanh(avg(atanh(greatest(-0.999999, least(0.999999, rho))))))) as rho,
       count(*) as n_matrices
from mat group by 1, 2, 3

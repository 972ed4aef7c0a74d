with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), n as (select work_station_id, equipment_id,
   min(coalesce(nullif(trim(equipment_name), ''), nullif(trim(equipment_no), ''))) as name
   from cur where equipment_id is not null group by 1, 2)
select work_station_id, equipment_id, name,
       case when contains(name, '-') then trim(substr(name, strpos(name, '-') + 1)) else name end as label,
       case when row_number() over (partition by work_station_id, name order by equipment_id) = 1 then name
            else name || '_' || row_number() over (partition by work_station_id, name order by equipment_id) end as unique_name
from n

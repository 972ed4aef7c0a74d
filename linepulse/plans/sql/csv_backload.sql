-- Back-load: lines of export files not yet loaded, fields typed, lines missing a required field
-- rejected, one row per reading code from the greatest (source_file, line_no).
with pending as (
    select e.* from csv_exports e
    where not exists (select 1 from load_manifest m where m.status = 'done' and m.source_file = e.source_file)
), txt as (
    select source_file, line_no,
           case when lower(trim(plant_id)) in ('', 'none', 'null', 'nan') then null else trim(plant_id) end as plant_id,
           case when lower(trim(work_center_id)) in ('', 'none', 'null', 'nan') then null else trim(work_center_id) end as work_center_id,
           case when lower(trim(work_station_id)) in ('', 'none', 'null', 'nan') then null else trim(work_station_id) end as work_station_id,
           case when lower(trim(job_order_operation_id)) in ('', 'none', 'null', 'nan') then null else trim(job_order_operation_id) end as job_order_operation_id,
           case when lower(trim(measurement_date)) in ('', 'none', 'null', 'nan') then null else trim(measurement_date) end as measurement_date,
           case when lower(trim(unique_code)) in ('', 'none', 'null', 'nan') then null else trim(unique_code) end as unique_code,
           case when lower(trim(equipment_no)) in ('', 'none', 'null', 'nan') then null else trim(equipment_no) end as equipment_no,
           case when lower(trim(equipment_name)) in ('', 'none', 'null', 'nan') then null else trim(equipment_name) end as equipment_name,
           case when lower(trim(equipment_type)) in ('', 'none', 'null', 'nan') then null else trim(equipment_type) end as equipment_type,
           case when lower(trim(counter_reading)) in ('', 'none', 'null', 'nan') then null else trim(counter_reading) end as counter_reading,
           case when lower(trim(gen_read_val)) in ('', 'none', 'null', 'nan') then null else trim(gen_read_val) end as gen_read_val,
           case when lower(trim(good)) in ('', 'none', 'null', 'nan') then null else trim(good) end as good,
           case when lower(trim(workstation_state)) in ('', 'none', 'null', 'nan') then null else trim(workstation_state) end as workstation_state,
           case when lower(trim(produced_stock_no)) in ('', 'none', 'null', 'nan') then null else trim(produced_stock_no) end as produced_stock_no,
           case when lower(trim(operationtaskcode)) in ('', 'none', 'null', 'nan') then null else trim(operationtaskcode) end as operationtaskcode
    from pending
), typed as (
    select source_file, line_no, unique_code, equipment_no, equipment_name, workstation_state, produced_stock_no,
           operationtaskcode,
           coalesce(try_cast(plant_id as integer), case when isfinite(try_cast(plant_id as double)) and try_cast(plant_id as double) = floor(try_cast(plant_id as double)) then cast(try_cast(plant_id as double) as integer) end) as plant_id,
           coalesce(try_cast(work_center_id as integer), case when isfinite(try_cast(work_center_id as double)) and try_cast(work_center_id as double) = floor(try_cast(work_center_id as double)) then cast(try_cast(work_center_id as double) as integer) end) as work_center_id,
           coalesce(try_cast(work_station_id as integer), case when isfinite(try_cast(work_station_id as double)) and try_cast(work_station_id as double) = floor(try_cast(work_station_id as double)) then cast(try_cast(work_station_id as double) as integer) end) as work_station_id,
           coalesce(try_cast(job_order_operation_id as integer), case when isfinite(try_cast(job_order_operation_id as double)) and try_cast(job_order_operation_id as double) = floor(try_cast(job_order_operation_id as double)) then cast(try_cast(job_order_operation_id as double) as integer) end) as job_order_operation_id,
           case when regexp_full_match(counter_reading, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') and isfinite(try_cast(counter_reading as double)) then try_cast(counter_reading as double) end as counter_reading,
           case when regexp_full_match(gen_read_val, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') and isfinite(try_cast(gen_read_val as double)) then try_cast(gen_read_val as double) end as gen_read_val,
           case when lower(equipment_type) in ('true', '1', 't', 'yes', 'y') then true when lower(equipment_type) in ('false', '0', 'f', 'no', 'n') then false end as equipment_type,
           case when lower(good) in ('true', '1', 't', 'yes', 'y') then true when lower(good) in ('false', '0', 'f', 'no', 'n') then false end as good,
           case when regexp_full_match(measurement_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
                then try_cast(substr(measurement_date, 1, 10) || ' ' || regexp_extract(measurement_date, '[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) as timestamp) end as measurement_date
    from txt
), ranked as (
    select *, row_number() over (partition by unique_code order by source_file desc, line_no desc) as rn
    from typed
    where plant_id is not null and work_center_id is not null and work_station_id is not null
      and measurement_date is not null and unique_code is not null
)
select unique_code, plant_id, work_center_id, work_station_id, measurement_date, equipment_no, equipment_name,
       equipment_type, counter_reading, gen_read_val, good, workstation_state, produced_stock_no, operationtaskcode,
       job_order_operation_id, source_file
from ranked where rn = 1

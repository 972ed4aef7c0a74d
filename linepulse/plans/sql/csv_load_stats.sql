-- Load statistics per export file not yet loaded: lines seen, accepted and rejected by reason.
with pending as (
    select e.* from csv_exports e
    where not exists (select 1 from load_manifest m where m.status = 'done' and m.source_file = e.source_file)
), txt as (
    select source_file,
           case when lower(trim(plant_id)) in ('', 'none', 'null', 'nan') then null else trim(plant_id) end as plant_id,
           case when lower(trim(work_center_id)) in ('', 'none', 'null', 'nan') then null else trim(work_center_id) end as work_center_id,
           case when lower(trim(work_station_id)) in ('', 'none', 'null', 'nan') then null else trim(work_station_id) end as work_station_id,
           case when lower(trim(measurement_date)) in ('', 'none', 'null', 'nan') then null else trim(measurement_date) end as measurement_date,
           case when lower(trim(unique_code)) in ('', 'none', 'null', 'nan') then null else trim(unique_code) end as unique_code
    from pending
), typed as (
    select source_file, unique_code,
           coalesce(try_cast(plant_id as integer), case when isfinite(try_cast(plant_id as double)) and try_cast(plant_id as double) = floor(try_cast(plant_id as double)) then cast(try_cast(plant_id as double) as integer) end) as plant_id,
           coalesce(try_cast(work_center_id as integer), case when isfinite(try_cast(work_center_id as double)) and try_cast(work_center_id as double) = floor(try_cast(work_center_id as double)) then cast(try_cast(work_center_id as double) as integer) end) as work_center_id,
           coalesce(try_cast(work_station_id as integer), case when isfinite(try_cast(work_station_id as double)) and try_cast(work_station_id as double) = floor(try_cast(work_station_id as double)) then cast(try_cast(work_station_id as double) as integer) end) as work_station_id,
           case when regexp_full_match(measurement_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
                then try_cast(substr(measurement_date, 1, 10) || ' ' || regexp_extract(measurement_date, '[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)', 1) as timestamp) end as measurement_date
    from txt
), flagged as (
    select source_file, measurement_date is null as bad_date, unique_code is null as bad_key,
           plant_id is null or work_center_id is null or work_station_id is null or measurement_date is null
           or unique_code is null as missing
    from typed
)
select source_file, count(*) as rows_seen, count(*) filter (where not missing) as rows_ok,
       count(*) filter (where missing) as missing_required, count(*) filter (where bad_date) as bad_datetime,
       count(*) filter (where bad_key) as bad_key
from flagged group by source_file

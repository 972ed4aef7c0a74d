with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), t as (select distinct work_station_id, measurement_date from cur),
r as (select *, row_number() over (partition by work_station_id order by measurement_date) as row_no,
             count(*) over (partition by work_station_id) as n from t)
select work_station_id, measurement_date, row_no, case when row_no <= floor(0.8 * n) then 'train' else 'test' end as part from r

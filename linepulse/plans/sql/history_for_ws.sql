with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (select *, case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then 'NONE'
                          else trim(produced_stock_no) end as stock_no from cur)
select * from (
  select work_station_id, stock_no, cast(row_number() over (partition by work_station_id, stock_no
         order by measurement_date desc, unique_code) as integer) as pos, unique_code, measurement_date, equipment_name,
         counter_reading, gen_read_val
  from k) where pos <= 20000

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select unique_code, measurement_date, equipment_name, counter_reading from cur
where work_station_id = 77 and equipment_type = false and measurement_date >= timestamp '2026-02-10 00:00:00'
  and measurement_date < timestamp '2026-02-17 00:00:00' and trim(produced_stock_no) = 'ST-70012'
  and counter_reading is not null and not isnan(counter_reading)

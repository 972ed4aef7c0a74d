with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1)
select unique_code, strftime(measurement_date, '%Y-%m') as year_month, cast(measurement_date as date) as partition_date,
       cast(month(measurement_date) as varchar) || '-' || strftime(measurement_date, '%Y') as month_year,
       strftime(measurement_date, '%Y') as year_text, cast(epoch_ms(measurement_date) as varchar) as epoch_ms,
       date_trunc('minute', measurement_date) as minute_start, time_bucket(interval '10 minutes', measurement_date) as ten_minute_start,
       date_trunc('day', measurement_date) + interval '8 hours' * (hour(measurement_date) // 8) as shift_start
from cur

with cur as (select * exclude (rn, measurement_date, inserted_at), timezone('UTC', measurement_date) as measurement_date, timezone('UTC', inserted_at) as inserted_at from (select *, row_number() over (partition by unique_code order by inserted_at desc) as rn from sensor_readings) where rn = 1), k as (
  select *, case when regexp_matches(lower(coalesce(trim(operationtaskcode), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(operationtaskcode) end as op_tc,
            case when regexp_matches(lower(coalesce(trim(produced_stock_no), '')), '^\s*(none|null|nan|0|n/a|unknown|unk)?\s*(\|+\s*(none|null|nan|0|n/a|unknown|unk)?\s*)*$') then null else trim(produced_stock_no) end as stock_no
  from cur),
keyed as (select * from k where op_tc is not null and stock_no is not null),
per_pid as (select job_order_operation_id, arg_max_null(op_tc, (measurement_date, unique_code)) as op_tc,
                   arg_max_null(stock_no, (measurement_date, unique_code)) as stock_no
            from keyed where job_order_operation_id is not null group by 1)
select p.job_order_operation_id, p.op_tc, p.stock_no, r.unique_code, r.work_station_id, r.measurement_date
from per_pid p join keyed r on r.op_tc = p.op_tc and r.stock_no = p.stock_no

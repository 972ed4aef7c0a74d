select work_station_id, target, cast(row_number() over (partition by work_station_id, target
       order by mae asc nulls last, n_test desc, model_id) as integer) as rank, model_id, mae, n_test
from model_runs

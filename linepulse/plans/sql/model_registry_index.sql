select model_id, split_part(ws_uid, ':', 1) as customer,
       try_cast(nullif(regexp_extract(ws_uid, ':WC(-?\d+)', 1), '') as integer) as work_center_id,
       try_cast(nullif(regexp_extract(ws_uid, ':WS(-?\d+)', 1), '') as integer) as work_station_id,
       stock_no, op_tc, target, coalesce(mae, 'infinity'::double) as mae_or_inf, coalesce(rmse, 'infinity'::double) as rmse_or_inf,
       cast(len(feature_names) as integer) as n_features, stock_no = 'ALL' or op_tc = 'ALL' as is_generic
from model_runs

"""Writers of result tables, files and archives."""

from linepulse.sinks.results import read_rows, replace_rows
from linepulse.sinks.writers import (
    export_csv,
    importance_maps,
    matrix_maps,
    prediction_maps,
    run_csv_backload,
    save_lag_models,
    write_archive,
    write_by_workstation,
    write_reports,
)

__all__ = ["export_csv", "importance_maps", "matrix_maps", "prediction_maps", "read_rows", "replace_rows", "run_csv_backload",
           "save_lag_models", "write_archive", "write_by_workstation", "write_reports"]

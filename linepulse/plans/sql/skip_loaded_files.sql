select source_file, count(*) as n_lines from csv_exports
where source_file not in (select source_file from load_manifest where status = 'done') group by 1

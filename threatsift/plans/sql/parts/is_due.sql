-- Whether ts lies after the cursor last_run.
(coalesce(last_run, 0) = 0 OR epoch_us(ts) > last_run * 1000000)

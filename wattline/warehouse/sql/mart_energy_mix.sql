-- uses: mix_by_run
SELECT * EXCLUDE (run) FROM mix_by_run WHERE run = 'latest'

-- uses: scheduled_run
SELECT * FROM scheduled_run

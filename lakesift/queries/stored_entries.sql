-- The entries of the stored jobs, each with the flaw in its target, if any.
entries AS (
    SELECT *, source_folder AS folder,
        CASE
            WHEN target_type NOT IN ('string', 'double', 'long', 'int', 'short') THEN 'bad_target_type'
            WHEN count(*) OVER (PARTITION BY job_id, lower(replace(target_name, '`', ''))) > 1 THEN 'duplicate_target'
        END AS flaw
    FROM mapping_jobs JOIN mapping_entries USING (job_id)
),

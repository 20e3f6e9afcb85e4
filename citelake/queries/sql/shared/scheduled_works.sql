-- uses: scheduled_harvest
-- What the scheduled harvest lands, without the batch names, which differ from run to run.
SELECT concept_name, work_pos, concept_id, work_id, title, cited_by_count FROM scheduled_harvest

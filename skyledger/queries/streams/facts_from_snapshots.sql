-- What ingesting the snapshots appends, without the keys, which the load is free to choose.
WITH accepted AS (SELECT * FROM {{clean_states}} WHERE {{text_fits}})
SELECT * FROM {{unobserved_facts}}

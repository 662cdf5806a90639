WITH accepted AS {{accepted_states}} SELECT * FROM {{unobserved_facts}}

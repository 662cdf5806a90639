WITH dim_registry AS {{build_registry}} SELECT * FROM {{registry_coverage}}

"""What the published warehouse tables and their columns hold, as SQL users read it."""

TABLE_DESCRIPTIONS = {
    "rebuild_carbody_registry": "One row per registered car body: first and last pass, decoded body record, checkpoint, project number.",
    "fct_position_current_all": "Conveyor positions holding a carrier, with trimmed vehicle id, project match and classification.",
    "fct_vehicle_position_current": "Current position of each product or project vehicle, one row per vehicle.",
    "fct_abnormal_vehicle_current": "Carrier positions whose vehicle is abnormal, with a reason; not deduplicated.",
    "fct_vehicle_defect_detection": "Inspections with a usable serial, keyed by the trimmed vehicle id.",
    "fct_vehicle_defect_enriched": "Every registered body with each of its inspections, or one empty row if never inspected.",
    "dim_process_area": "Process-area dimension.",
    "dim_vehicle_profile": "One row per vehicle combining current position, latest inspection and registry.",
    "mart_vehicle_quality_360": "Each body-inspection row with the vehicle's current position and dictionary names.",
    "mart_abnormal_vehicle_current": "Abnormal carrier positions with area, carrier-type and code names.",
    "mart_position_current_overview": "Every carrier position with entity label, status, area, names and flags.",
    "source_watermarks": "Freshness marks of the sources as name/value rows.",
}

# Columns of the registry that other tables carry with the prefix `carbody_`.
REGISTRY_DESCRIPTIONS = {
    "first_seen_at": "Time of the body's first station pass (shop wall clock).",
    "last_seen_at": "Time of the body's last station pass (shop wall clock).",
    "first_rw_station": "Read/write station of the first pass.",
    "last_rw_station": "Read/write station of the last pass.",
    "first_body_type": "Body type reported by the first pass.",
    "last_body_type": "Body type reported by the last pass.",
    "station_pass_count": "Number of station passes of the body.",
    "reserved_1": "First reserved flag of the body record.",
    "reserved_2": "Second reserved flag of the body record.",
    "retention_checkpoint_station": "Checkpoint station that the body passed last.",
    "retention_checkpoint_pass_at": "Time of the last checkpoint pass (shop wall clock).",
}

# Columns of positions that the vehicle profile carries with the prefix `current_`.
POSITION_DESCRIPTIONS = {
    "position_id": "Number of the conveyor position.",
    "carrier_id": "Number of the skid or hanger on the position.",
    "carrier_type": "Code of the carrier type.",
    "process_area": "Process area of the position.",
    "full_rb_code": "PLC name followed by the roller-bed index.",
    "position_updated_at": "When the position's vehicle last changed.",
}

COLUMN_DESCRIPTIONS = {
    **REGISTRY_DESCRIPTIONS,
    **{f"carbody_{name}": text for name, text in REGISTRY_DESCRIPTIONS.items()},
    **POSITION_DESCRIPTIONS,
    **{f"current_{name}": f"{text[:-1]}, for the vehicle's current position." for name, text in POSITION_DESCRIPTIONS.items()},
    **{f"station_{n}_defect_count": f"Findings with a positive diameter at the {zone}." for n, zone in enumerate(("right side", "left side", "roof", "hood", "tailgate"), 1)},
    "vehicle_id": "Body id (trimmed where the table says so); its first 13 characters are the PIN.",
    "body_type": "Body-type code.",
    "platform_code": "Platform code.",
    "color_code": "Colour code.",
    "black_roof_flag": "Black-roof flag as read from the vehicle's record.",
    "rework_flag": "Rework flag as read from the vehicle's record.",
    "project_vehicle_no": "Project order whose PIN equals the first 13 characters of the vehicle id.",
    "plc": "Controller of the position.",
    "tag": "Body tag of the position, without the controller's name.",
    "rb_index": "Roller-bed index of the position on its controller.",
    "remark": "Free-text remark on the position.",
    "raw_data": "Last telegram received for the position.",
    "position_created_at": "When the position was set up.",
    "vehicle_updated_at": "When the position's vehicle last changed.",
    "entity_type": "project_vehicle, product_vehicle or abnormal_vehicle.",
    "entity_type_name": "Display name of the entity type.",
    "abnormal_type": "Why an abnormal position is abnormal; NULL for normal rows.",
    "abnormal_reason": "The reason for an abnormal position in words; NULL for normal rows.",
    "vehicle_status_code": "Entity type of a normal position, else its abnormal type.",
    "vehicle_status_name": "The status in words.",
    "history_id": "Number of the inspection.",
    "model": "Model number used by the inspection tunnel.",
    "type_name": "Type name of the inspected model.",
    "black_roof": "Black-roof label of the inspected model.",
    "detect_time": "Time of the inspection (shop wall clock).",
    "tunnel": "Inspection tunnel.",
    "cycle": "Inspection cycle.",
    "total_defect_count": "Findings with a positive diameter at the five body zones.",
    "has_defect_record": "True when the row carries an inspection, even one with zero defects.",
    "defect_model": "Model number of the inspection.",
    "defect_type_name": "Type name of the inspected model.",
    "defect_black_roof": "Black-roof label of the inspected model.",
    "defect_color_code": "Colour code of the inspection.",
    "process_area_name": "Name of the process area.",
    "process_area_description": "Description of the process area.",
    "process_area_sort_order": "Place of the process area in lists.",
    "source_area_id": "Id of the area in the source dictionary.",
    "description": "Description of the process area.",
    "sort_order": "Place of the process area in lists.",
    "created_at": "When the source row was created.",
    "updated_at": "When the row last changed.",
    "etl_loaded_at": "Load stamp of the refresh that wrote the row.",
    "source_name": "Source table and column that the mark describes.",
    "watermark_value": "The mark as text; empty if the source has none.",
    "tracking_type_name": "Dictionary name of the body type.",
    "tracking_color_code": "Colour code of the registered body.",
    "tracking_color_name": "Dictionary name of the colour.",
    "color_name": "Dictionary name of the colour.",
    "platform_name": "Dictionary name of the platform.",
    "carrier_type_name_cn": "Chinese name of the carrier type.",
    "is_black_roof": "True when a black-roof flag or label is set.",
    "is_rework": "True when the rework flag is set.",
    "black_roof_raw_tracking": "Black-roof flag of the current position.",
    "black_roof_raw_defect": "Black-roof label of the latest inspection.",
    "tracking_last_seen_at": "Last update of the vehicle's current position.",
    "defect_last_seen_at": "Time of the latest inspection (shop wall clock).",
}

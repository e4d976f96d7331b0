SELECT iid, note_id, line_no, item_no, metadata_name, metadata_value, time_metadata FROM meta

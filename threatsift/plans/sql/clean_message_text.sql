SELECT row_id, {{clean_text}} AS clean_text FROM stored_messages

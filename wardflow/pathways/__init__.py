"""Treatment pathway analysis: action sequences, wait times and process mining."""

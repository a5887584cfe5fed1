SELECT change_seq, id, change_ts, accepted, reasons FROM validated_changes

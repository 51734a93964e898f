{cleaned_log}

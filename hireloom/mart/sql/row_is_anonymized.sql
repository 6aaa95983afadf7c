-- Whether a history row has the erasure marker in all four personal columns.
contains(first_name, 'Anonymized') AND contains(last_name, 'Anonymized')
AND contains(mobile_phone, 'Anonymized') AND contains(email_address, 'Anonymized')

-- The day names a meeting may have, in lower case.
'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'

-- What fee text must look like to be a number.
SELECT ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([Ee][-+]?[0-9]+)? *'

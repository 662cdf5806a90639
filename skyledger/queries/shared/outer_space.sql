-- A pattern for Unicode white space at either end of a text.
'^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$'

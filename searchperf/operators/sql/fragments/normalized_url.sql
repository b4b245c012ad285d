list_transform(
    [regexp_replace(regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g'), '[?#].*', '', 's')],
    lambda u: regexp_replace(
        lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.-]*:')) || regexp_replace(u, '^[A-Za-z][A-Za-z0-9+.-]*:', ''),
        '^((?:https?:)?//[^/]*/(?:.*/)?[^/;]*);\z', '\1', 's'))[1]

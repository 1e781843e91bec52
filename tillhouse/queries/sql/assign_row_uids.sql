SELECT DISTINCT receipt_id, line_no,
    regexp_replace(md5('till/sale:' || receipt_id),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-a\4-\5') AS sale_uid,
    regexp_replace(md5('till/sale_item:' || receipt_id || ':' || line_no),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-a\4-\5') AS sale_item_uid
FROM till_line

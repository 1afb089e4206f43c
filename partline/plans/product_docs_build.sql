-- Product search documents: every product, its columns unchanged, id as pro_id.
SELECT CAST(id AS VARCHAR) AS doc_id, id AS pro_id, pro_sno, maf_id, pro_name, cate_id,
       pro_group, img_url, pro_url, data_sheet, remark, status, op_admin_id,
       op_admin_name, created_time, last_update_time, is_rohs, supplier_category
FROM products

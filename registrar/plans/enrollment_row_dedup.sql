-- One row per enrollment_id; copies of a row are identical.
SELECT DISTINCT enrollment_id, offering_id, student_id, status, final_grade FROM enrollments

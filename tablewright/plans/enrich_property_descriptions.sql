-- Every property record with its seven code descriptions.
SELECT p.id, p.parcelid, l0.propertylandusedesc AS landuse, l1.airconditioningdesc AS aircon, l2.architecturalstyledesc AS architecture, l3.buildingclassdesc AS building_class, l4.heatingorsystemdesc AS heating, l5.storydesc AS story, l6.typeconstructiondesc AS construct_type
FROM property_records p
LEFT JOIN propertylandusetype l0 ON l0.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN airconditioningtype l1 ON l1.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype l2 ON l2.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype l3 ON l3.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype l4 ON l4.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN storytype l5 ON l5.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype l6 ON l6.typeconstructiontypeid = p.typeconstructiontypeid
